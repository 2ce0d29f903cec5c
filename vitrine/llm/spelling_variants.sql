-- The corpus's words, each with its much more frequent near word and the root that such forms lead to.
WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
    )) AS word
    FROM documents
), words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, n, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other, b.n AS other_n FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION
    SELECT gaps.word, words.word, words.n FROM gaps JOIN words ON rest = words.word
    UNION
    SELECT words.word, gaps.word, gaps.n FROM gaps JOIN words ON rest = words.word
), forms AS (
    SELECT word, n, count(other) AS n_near, if(max(other_n) >= 2 * n, max(other_n), NULL) AS form_n,
        if(form_n IS NULL, NULL, first(other ORDER BY other_n DESC, other)) AS form
    FROM words LEFT JOIN near USING (word)
    GROUP BY word, n
), rooted AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)
