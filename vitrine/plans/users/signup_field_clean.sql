-- Sign-up names without punctuation, and repaired ages.
WITH typed AS (
    SELECT DISTINCT post_id, if(route = 'signup', [form.username], [form.firstname, form.lastname]) AS names,
        try_cast(nullif(regexp_extract(form.age, '^ *([+-]?[0-9]+) *$', 1), '') AS INTEGER) AS years
    FROM form_posts
    WHERE route IN ('signup', 'signup_old')
), cleaned AS (
    SELECT *, [regexp_replace(part, '[[:punct:] ┼]', '', 'g') FOR part IN names] AS parts FROM typed
)
SELECT post_id, nullif(array_to_string([part FOR part IN parts IF part <> ''], ' '), '') AS name,
    if(years < 1, 1, years) AS age
FROM cleaned
