-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per character.
-- It also lowers letters one by one, which misses the rules for the dotted I and a final sigma.
WITH people AS (
    SELECT customer_number, birthdate, country, string_split(lower(regexp_replace(
        replace(first_name || ' ' || last_name, 'İ', 'i' || chr(775)),
        '(\p{L}\p{M}*)Σ($|[^\p{L}\p{M}])', '\1ς\2', 'g')), '') AS letters
    FROM gold_dim_customer WHERE first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT a.customer_number AS number_a, b.customer_number AS number_b, a.letters AS one,
        b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (birthdate, country)
    WHERE a.customer_number < b.customer_number AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT number_a, number_b, min(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
))::INTEGER AS name_distance
FROM pairs GROUP BY number_a, number_b HAVING name_distance <= 2
