-- The alerts that both rules raise on the rows of "ticks". The baseline is carried from tick to tick.
WITH RECURSIVE numbered AS (
    SELECT code, seq, trade_volume, row_number() OVER arrival AS tick_no,
           favg(trade_volume) OVER (arrival ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS mean_volume
    FROM ticks
    WINDOW arrival AS (PARTITION BY code ORDER BY seq)
), judged AS (
    SELECT code, seq, tick_no, [trade_volume] AS baseline, CAST(NULL AS DOUBLE) AS z FROM numbered WHERE tick_no = 1
    UNION ALL
    SELECT code, seq, tick_no, CASE WHEN abs(z) >= 5 THEN baseline ELSE list_append(baseline[-49:], trade_volume) END, z
    FROM (
        SELECT tick.*, baseline, list_median(baseline) AS centre,
               list_median(list_transform(baseline, lambda volume: abs(volume - centre))) AS mad,
               CASE WHEN tick.tick_no > 50 AND trade_volume >= 10 * mean_volume
                    THEN 0.6745 * (trade_volume - centre) / nullif(mad, 0) END AS z
        FROM judged JOIN numbered AS tick ON tick.code = judged.code AND tick.tick_no = judged.tick_no + 1
    )
)
SELECT ticks.*, 'volume' AS alert_type, z AS rate FROM ticks JOIN judged USING (seq) WHERE abs(z) >= 5
UNION ALL BY NAME
SELECT * EXCLUDE (tick_no, mean_price), 'price' AS alert_type FROM $price_rates WHERE abs(rate) >= 1.5
