WITH {{bookings}},
customers AS (
    SELECT email_key, string_split(name_key, '') AS letters, min(src_row) AS src_row
    FROM bookings WHERE name <> '' AND email <> '' GROUP BY email_key, name_key
),
-- DuckDB counts edits of bytes, so each pair is first respelled with one ASCII character per distinct letter.
pairs AS (
    SELECT a.src_row AS src_row_a, b.src_row AS src_row_b, a.letters AS letters_a, b.letters AS letters_b,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM customers a JOIN customers b ON a.email_key = b.email_key AND a.src_row < b.src_row
),
distances AS (
    SELECT src_row_a, src_row_b, levenshtein(
        array_to_string(list_transform(letters_a, lambda letter: chr(list_position(alphabet, letter))), ''),
        array_to_string(list_transform(letters_b, lambda letter: chr(list_position(alphabet, letter))), '')
    )::INT AS distance
    FROM pairs
)
SELECT * FROM distances WHERE distance BETWEEN 1 AND 2
