"""Detect each file's license from its header or the nearest ancestor license file, using only Spark SQL.

Passages that cannot match any template are filtered out map-side, so only the few remaining candidates are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from tickwarden.llm.corpus import text_or_empty
from tickwarden.llm.expressions import bind, document_frequencies, indices
from tickwarden.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tickwarden.operators.lookup import join_lookup
from tickwarden.storage.scratch import stage

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][^.]*|\.lesser)?(?:\.(?:txt|md|rst))?$"
# The leading comment, or any line or paragraph in the file, counts as a header if it contains one of these keywords.
_HEADER_KEYWORD_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights\s+reserved|permission|public\s+domain"
)
_LEADING_COMMENT_PATTERN = r"\A(?:[ \t]*+[#/*;%-].*+\R?)++"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_TERM_PATTERN = r"\p{L}++|[0-9]++"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `repo`, `path` and the applicable license for each (doc_id, repo, path, text) row.

    Headers and whole license files are compared with each license's `templates` by TF-IDF cosine similarity, with
    document frequencies computed over all files. `license` is the best match scoring at least `min_cosine`, and
    `cosine` is its score. `origin` is `own` if the file itself matched, or `inherited` if the match comes from the
    nearest recognized license file in the same or an ancestor directory, whose path is `license_path`. All four
    columns are null if no license applies. Ties are broken by license name, then by path.

    Null text is treated as empty, and files with a null repo are grouped as one repo. A file with a null path
    neither inherits nor propagates a license. Empty and `.` path segments are ignored. IDs are passed through
    unchanged, duplicate rows each get a result, and other columns are ignored.
    """
    corpus = _CorpusStats(files)
    template_vectors = stage(
        corpus.vectors(
            _create_templates_df(files.sparkSession, templates), "wording", "license"
        ),
        "license-templates",
    )
    cosine_bound = _build_cosine_upper_bound(template_vectors)
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    passages = F.filter(
        _extract_passages(text_or_empty(), is_license_file),
        lambda text: cosine_bound(text) >= min_cosine - 1e-6,
    )
    parsed_files = files.select(
        "doc_id",
        "repo",
        "path",
        bind(
            segments, lambda names: F.slice(names, 1, greatest(size(names) - 1, lit(0)))
        ).alias("folders"),
        is_license_file.alias("is_license_file"),
        passages.alias("passages"),
        monotonically_increasing_id().alias("serial"),
    )
    parsed_files = stage(parsed_files, "license-passages")

    candidates = parsed_files.select(
        "serial", explode("passages").alias("text")
    ).withColumn("passage", _hash_text(col("text")))
    passage_matches = _find_best_matches(
        corpus.vectors(candidates.select("passage", "text").distinct(), "passage"),
        template_vectors,
        min_cosine,
    )
    own_matches = (
        join_lookup(candidates, passage_matches, ["passage"])
        .groupBy("serial")
        .agg(F.min("match").alias("own"))
    )
    scored_files = join_lookup(
        parsed_files.drop("passages"), own_matches, ["serial"], "left"
    )

    directory = struct("repo", "folders").alias("directory")
    declared_licenses = scored_files.filter(
        "is_license_file AND own IS NOT NULL"
    ).groupBy(directory)
    declared_licenses = declared_licenses.agg(
        F.min(struct(col("own").alias("match"), "path")).alias("grant")
    )
    inherited_licenses = _resolve_directory_licenses(
        parsed_files.dropna(subset="folders").select("repo", "folders").distinct(),
        declared_licenses,
    )
    resolved = join_lookup(
        scored_files.select("*", directory), inherited_licenses, ["directory"], "left"
    )
    match = coalesce("own", "grant.match")
    has_own_match = col("own").isNotNull()
    return resolved.select(
        "doc_id",
        "repo",
        "path",
        match["license"].alias("license"),
        (-match["negated_cosine"]).alias("cosine"),
        when(has_own_match, "own").when(match.isNotNull(), "inherited").alias("origin"),
        when(~has_own_match, col("grant.path")).alias("license_path"),
    )


def _hash_text(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Return the passages to compare with the templates: a file's headers, plus the full text of a license file."""
    comment = array(regexp_extract(text, _LEADING_COMMENT_PATTERN, 0))
    parts = concat(comment, split(text, _PARAGRAPH_BREAK_PATTERN), split(text, "\n"))
    headers = when(
        text.rlike(_HEADER_KEYWORD_PATTERN),
        F.filter(parts, lambda part: part.rlike(_HEADER_KEYWORD_PATTERN)),
    )
    full_text = when(is_license_file, array(text))
    return array_distinct(
        concat(headers.otherwise(array()), full_text.otherwise(array()))
    )


def _create_templates_df(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    template_rows = [
        (name, text)
        for name, texts in templates.items()
        for text in dict.fromkeys(texts)
    ]
    if not template_rows:
        raise ValueError("there are no templates to compare with")
    names, texts = zip(*template_rows)
    return spark.createDataFrame(
        pa.table({"wording": range(len(names)), "license": names, "text": texts})
    )


class _CorpusStats:
    """Corpus-wide document frequencies used to build TF-IDF vectors."""

    def __init__(self, files: DataFrame):
        self._frequencies = stage(
            document_frequencies(
                files, array_distinct(_extract_terms(text_or_empty()))
            ),
            "frequencies",
        )
        self._idf = 1 + log((1 + files.count()) / (1 + coalesce("n_docs", lit(0))))

    def vectors(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return L2-normalized TF-IDF vectors as rows of the key columns, `term`, `idf` and `weight`."""
        terms = texts.select(*keys, explode(_extract_terms(col("text"))).alias("term"))
        term_counts = stage(terms.groupBy(*keys, "term").count(), "term-counts")
        term_stats = join_lookup(
            self._frequencies,
            term_counts.groupBy("term").agg(F.count("*").alias("n_uses")),
            ["term"],
        )
        weighted = join_lookup(
            term_counts, term_stats, ["term"], "left", key_rows="n_uses"
        ).withColumn("idf", self._idf)
        tf_idf = _tf_idf(col("count"), col("idf"))
        norm = sqrt(F.sum(tf_idf**2).over(Window.partitionBy(*keys)))
        return weighted.select(*keys, "term", "idf", (tf_idf / norm).alias("weight"))


def _tf_idf(count: Column, idf: Column) -> Column:
    return (1 + log(count)) * idf


def _build_cosine_upper_bound(
    template_vectors: DataFrame,
) -> Callable[[Column], Column]:
    """Return a function that maps a text to an upper bound on its cosine similarity with any template.

    The bound gives each template term its maximum weight across all templates, and every other term in the text
    the minimum possible TF-IDF of 1. Only the template vocabulary is collected to the driver.
    """
    vocabulary = (
        template_vectors.groupBy("term").agg(F.max("idf"), F.max("weight")).collect()
    )
    terms, idfs, max_weights = (list(column) for column in zip(*vocabulary))
    idf_by_term, max_weight_by_term = (
        map_from_arrays(lit(terms), lit(values)) for values in (idfs, max_weights)
    )

    def score_terms(sorted_terms: Column) -> Column:
        def score_run(end: Column, start: Column) -> Column:
            tf_idf = _tf_idf(end - start, idf_by_term[sorted_terms[start]])
            return struct(
                (tf_idf * max_weight_by_term[sorted_terms[start]]).alias("product"),
                (tf_idf**2).alias("square"),
            )

        def score_runs(starts: Column) -> Column:
            return zip_with(
                F.slice(array_append(starts, size(sorted_terms)), 2, size(starts)),
                starts,
                score_run,
            )

        return bind(
            F.filter(
                indices(size(sorted_terms)),
                lambda i: ~get(sorted_terms, i - 1).eqNullSafe(sorted_terms[i]),
            ),
            score_runs,
        )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def compute_bound(all_terms: Column) -> Column:
        def normalize_dot_product(term_scores: Column) -> Column:
            n_other_terms = size(array_distinct(all_terms)) - size(term_scores)
            return try_divide(
                sum_array(term_scores["product"]),
                sqrt(sum_array(term_scores["square"]) + n_other_terms),
            )

        return bind(
            bind(
                sort_array(F.filter(all_terms, lambda term: term.isin(terms))),
                score_terms,
            ),
            normalize_dot_product,
        )

    return lambda text: bind(_extract_terms(text), compute_bound)


def _find_best_matches(
    passage_vectors: DataFrame, template_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `match` for each `passage` that reaches `min_cosine`. Better matches sort first."""
    shared_terms = join_lookup(
        passage_vectors,
        template_vectors.drop("idf").withColumnRenamed("weight", "template_weight"),
        ["term"],
    )
    # Round so that scores, and therefore ties, do not depend on floating-point summation order.
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9)
    similarities = shared_terms.groupBy("passage", "wording", "license").agg(
        cosine.alias("cosine")
    )
    match = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-col("cosine")).alias("negated_cosine"),
        "license",
    )
    return (
        similarities.filter(col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _resolve_directory_licenses(
    directories: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Return the license (`grant`) of each `directory`, falling back to its nearest ancestor that declares one."""
    ancestors = directories.withColumn("depth", explode(indices(size("folders") + 1)))
    ancestor = struct("repo", F.slice("folders", 1, col("depth")).alias("folders"))
    licensed_ancestors = join_lookup(
        ancestors.withColumn("directory", ancestor), declared_licenses, ["directory"]
    ).groupBy("repo", "folders")
    return licensed_ancestors.agg(max_by("grant", "depth").alias("grant")).select(
        struct("repo", "folders").alias("directory"), "grant"
    )
