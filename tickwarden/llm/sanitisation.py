"""Redact PII and the correlated terms that could disclose it, using only Spark SQL.

Implements Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016), with the corpus as the attacker's background knowledge. An entity mentioned in n of N documents
has information content log(N / n). A term's disclosure risk is its pointwise mutual information (PMI) with the entity
divided by that information content. The risk is 1 if every document containing the term also mentions the entity.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickwarden.llm.corpus import select_texts, text_or_empty
from tickwarden.llm.expressions import (
    bind,
    document_frequencies,
    find_match_spans,
    replace_spans,
    span,
)
from tickwarden.llm.pii_patterns import (
    PII_KINDS,
    PiiKind,
    sort_spans_by_start,
    find_pii_spans,
)
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

_WORD_PATTERN = r"\p{L}{4,}+"
_STEM_LENGTH = 3
_REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity `kinds` to protect and the disclosure threshold at which a term is considered risky.

    Rare words co-occur with entities by chance, so an entity-term pair must appear in at least `min_texts` distinct texts.
    """

    kinds: Sequence[PiiKind] = PII_KINDS
    disclosure_limit: float = 0.9
    min_texts: int = 2

    def __post_init__(self):
        if not 0 < self.disclosure_limit <= 1 or self.min_texts < 1 or not self.kinds:
            raise ValueError(
                "a policy needs kinds, a disclosure limit above 0 and up to 1, and at least one text"
            )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return `doc_id`, the sanitised `text` and the replaced `spans` for each input row.

    Each span has a `start` and exclusive `end` in code points, a `kind` and a `replacement`. Spans are sorted by
    start, then by kind in policy order; overlapping spans are merged on replacement. Two extra kinds cover risky words
    (four or more letters) in documents that mention the entity they disclose: `generalised` keeps the word's
    three-letter stem, and `removed` redacts the whole word when the stem is also risky.
    Documents that mention no entity are never changed.

    Null text becomes an empty string. IDs are passed through, so null and duplicate IDs are allowed. Every row counts
    as a document in the statistics, but duplicate texts count once towards `SanitisationPolicy.min_texts`.
    """
    return _apply_redactions(select_texts(docs), policy).select(
        "row.doc_id", "text", "spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving null texts and all other columns."""
    text = when(col("row.text").isNotNull(), col("text"))
    return (
        _apply_redactions(docs, policy)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _apply_redactions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    def mask_mention(mention: Column) -> Column:
        placeholders = create_map(
            *(
                lit(x)
                for kind in policy.kinds
                for x in (kind.name, f"[{kind.name.upper()}]")
            )
        )
        return span(
            mention["start"],
            mention["end"],
            kind=mention["kind"],
            replacement=placeholders[mention["kind"]],
        )

    text_key = unhex(sha2(text_or_empty(), 256)).alias("text_key")
    risky_spans = _find_risky_spans(
        docs.select(text_key, text_or_empty().alias("text")), policy
    )
    joined = join_lookup(
        docs.select(text_key, struct("*").alias("row")),
        risky_spans,
        ["text_key"],
        "left",
    )
    text = coalesce("row.text", lit(""))
    spans = concat(
        transform(find_pii_spans(text, policy.kinds), mask_mention),
        coalesce("risky_spans", array()),
    )
    with_spans = joined.select("row", sort_spans_by_start(spans).alias("spans"))
    return with_spans.withColumn(
        "text", replace_spans(text, col("spans"), lambda s: s["replacement"])
    )


def _stem(word: Column) -> Column:
    return substring(word, 1, _STEM_LENGTH)


def _extract_terms(words: Column) -> Column:
    """Return the distinct words and stems. Words are always longer than stems, so the two cannot collide."""
    return bind(
        array_distinct(words),
        lambda unique: concat(unique, array_distinct(transform(unique, _stem))),
    )


def _find_risky_spans(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return `risky_spans` per `text_key`, omitting texts that have none."""
    entity_texts = stage(
        _find_texts_with_frequent_entities(texts, policy), "exposed-texts"
    )
    risky_terms = stage(_find_risky_terms(texts, entity_texts, policy), "risky-terms")
    words = entity_texts.select("text_key", inline("words")).withColumn(
        "term", lower("value")
    )
    risky_stems = risky_terms.filter(length("term") == _STEM_LENGTH).withColumn(
        "stem_is_risky", lit(True)
    )
    stems = join_lookup(words, risky_terms, ["text_key", "term"], "semi").withColumn(
        "term", _stem(col("term"))
    )
    flagged_stems = join_lookup(stems, risky_stems, ["text_key", "term"], "left")
    bounds = col("start"), col("end")
    removed = span(
        *bounds, kind=lit("removed"), replacement=lit(_REDACTION_PLACEHOLDER)
    )
    generalised = span(
        *bounds,
        kind=lit("generalised"),
        replacement=concat(_stem(col("value")), lit("*")),
    )
    redaction = when(col("stem_is_risky"), removed).otherwise(generalised)
    return flagged_stems.groupBy("text_key").agg(
        collect_list(redaction).alias("risky_spans")
    )


def _find_texts_with_frequent_entities(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return `copies`, `entities` and `words` for each distinct text with an entity found in at least `min_texts` texts.

    Entities that occur in exactly the same texts have identical statistics. They are collapsed into one entry so
    that a page full of addresses does not produce a cross product of addresses and words.
    """
    entities = array_distinct(find_pii_spans(col("text"), policy.kinds)["entity"])
    mentions = (
        texts.select("text_key", explode(entities).alias("entity"))
        .groupBy("text_key", "entity")
        .count()
    )
    mentions = stage(mentions, "mentions")
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("n_texts"),
        struct(
            bit_xor(xxhash64("text_key")).alias("texts"), F.sum("count").alias("n_docs")
        ).alias("footprint"),
    )
    frequent_entities = entity_stats.filter(col("n_texts") >= policy.min_texts)
    frequent_mentions = join_lookup(
        mentions, frequent_entities, ["entity"], key_rows="n_texts"
    )
    per_text = frequent_mentions.groupBy("text_key").agg(
        F.max("count").alias("copies"), collect_set("footprint").alias("entities")
    )
    entity_texts = join_lookup(texts, per_text, ["text_key"]).dropDuplicates(
        ["text_key"]
    )

    def extract_non_pii_words(pii_spans: Column) -> Column:
        masked_text = replace_spans(
            col("text"), pii_spans, lambda s: repeat(lit(" "), s["end"] - s["start"])
        )
        return bind(masked_text, lambda text: find_match_spans(text, _WORD_PATTERN))

    words = bind(
        sort_spans_by_start(find_pii_spans(col("text"), policy.kinds)),
        extract_non_pii_words,
    )
    return entity_texts.select("text_key", "copies", "entities", words.alias("words"))


def _find_risky_terms(
    texts: DataFrame, entity_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the (`text_key`, `term`) pairs where the term reaches the disclosure limit for an entity in that text."""
    n_corpus = max(1, texts.count())

    def reaches_disclosure_limit(n_both: Column, n_entity: Column) -> Column:
        information_content = log(n_corpus / n_entity)
        pmi = information_content + log(n_both / col("n_docs"))
        return (information_content > 0) & (
            pmi >= policy.disclosure_limit * information_content
        )

    def count_with_min_support(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias("n_both"), count("*").alias("n_texts")
        )
        return counts.filter(col("n_texts") >= policy.min_texts)

    def to_lowercase_terms(words: Column) -> Column:
        return _extract_terms(transform(words, lambda word: lower(word)))

    text_terms = entity_texts.select(
        "text_key",
        "copies",
        "entities",
        explode(to_lowercase_terms(col("words.value"))).alias("term"),
    )
    frequencies = document_frequencies(
        texts, to_lowercase_terms(regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    )
    # Prune terms before pairing with entities. Upper bound: the term always co-occurs with the rarest possible entity.
    could_disclose = reaches_disclosure_limit(col("n_both"), lit(policy.min_texts))
    candidates = (
        count_with_min_support(text_terms, "term")
        .join(frequencies, "term")
        .filter(could_disclose)
    )
    candidate_text_terms = stage(
        join_lookup(text_terms, candidates.drop("n_both"), ["term"]), "suspect-terms"
    )
    pairs = candidate_text_terms.select(
        "text_key", "copies", "term", "n_docs", explode("entities").alias("entity")
    )
    risky_pairs = count_with_min_support(pairs, "entity", "term", "n_docs").filter(
        reaches_disclosure_limit(col("n_both"), col("entity.n_docs"))
    )
    return (
        join_lookup(pairs, risky_pairs, ["entity", "term"], "semi")
        .select("text_key", "term")
        .distinct()
    )
