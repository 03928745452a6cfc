-- uses: triage_logs
-- The first five words of each swap log as integers of any size, built bit by bit.
SELECT *,
       [list_reduce([digit::BIGNUM FOR digit IN word], lambda total, digit: total + total + digit) FOR word IN bits]
           AS unsigned,
       [list_reduce([digit::BIGNUM FOR digit IN word], lambda total, digit: total + total + digit,
                    IF(word[1] = '1', -1, 0)::BIGNUM) FOR word IN bits] AS signed
FROM (
    SELECT raw_logs.*, protocol,
           [string_split(unhex(word)::BIT::VARCHAR, '')
            FOR word IN regexp_extract_all(regexp_replace(data_hex, '^0x', ''), '.{64}')[:5]] AS bits
    FROM raw_logs
    JOIN triage_logs USING (log_id)
    WHERE status = 'swap'
)
