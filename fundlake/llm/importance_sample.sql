WITH texts AS (
    SELECT doc_id, text, true AS own FROM documents
    UNION ALL
    SELECT NULL, text, false FROM benchmark
),
words AS (
    SELECT doc_id, own, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
),
-- CRC-32, one bit at a time from the lowest of each byte; 3988292384 is its reversed polynomial.
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(encode(word)::BIT, xor(place, 7)::INT)::BIGINT FOR place IN range(8 * strlen(word))],
        lambda crc, next_bit: xor(crc >> 1, 3988292384 * xor(crc & 1, next_bit)),
        4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
),
counts AS (
    SELECT bucket, count(*) FILTER (own)::DOUBLE AS s, count(*) FILTER (NOT own)::DOUBLE AS t
    FROM words JOIN buckets USING (word)
    GROUP BY ALL
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS features, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE own
    GROUP BY ALL
),
scores AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
