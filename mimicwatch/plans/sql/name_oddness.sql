-- The mean surprise of each label's character triples.
WITH spelled AS (
    SELECT registered_sld, count(DISTINCT domain) AS domains,
           string_split(registered_sld, '') AS letters
    FROM {sightings} WHERE registered_sld != '' GROUP BY registered_sld
), triples AS (
    SELECT registered_sld, domains,
           unnest([padded[i:i + 2] FOR i IN range(1, len(padded) - 1)]) AS triple
    FROM (SELECT *, ['start', 'start'] || letters || ['end'] AS padded FROM spelled)
), likelihoods AS (
    SELECT registered_sld, domains, (count(*) OVER (PARTITION BY triple) + 1) / (
        count(*) OVER (PARTITION BY triple[1:2])
        + (SELECT count(*) + 1 FROM (SELECT DISTINCT unnest(letters) FROM spelled))
    ) AS probability
    FROM triples
)
SELECT registered_sld, domains, avg(-log2(probability)) AS oddness FROM likelihoods GROUP BY ALL
