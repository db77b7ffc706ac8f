-- The result of language_model_scores without its trigram score, stated for DuckDB.
-- A space stands for the end token, since no word has one.
WITH bytes AS (
    SELECT doc_id, text, list_transform(string_split(doc_id::VARCHAR, ''), lambda c: ord(c)::BIGINT) AS digits
    FROM documents
), folds AS (
    -- CRC-32 of the id's digits, a bit at a time.
    SELECT doc_id, text, xor(list_reduce(
        flatten(list_transform(digits, lambda byte: [byte, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295::BIGINT), 4294967295) % 10 = 0 AS held_out
    FROM bytes
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       fsum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
