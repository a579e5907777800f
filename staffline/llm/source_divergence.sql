WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), used AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS uses FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (
    SELECT lang, count(*) AS v, sum(uses) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), uses AS (
    SELECT g.lang, g.source, k.term, k.uses AS lang_uses, coalesce(u.uses, 0) AS uses
    FROM groups g JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM used GROUP BY ALL) u
      ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
), shares AS (
    SELECT lang, source, term, uses,
           (1 + 1000000000::HUGEINT * (uses + 2) // (sum(uses) OVER (PARTITION BY lang, source) + 2 * v))::BIGINT AS p,
           (1 + 1000000000::HUGEINT * (lang_uses + 2) // (n + 2 * v))::BIGINT AS q
    FROM uses JOIN langs USING (lang)
), found AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
    FROM shares WHERE uses > 0 AND p > q
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source,
           (SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)
            FROM shares x JOIN shares y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source)
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
