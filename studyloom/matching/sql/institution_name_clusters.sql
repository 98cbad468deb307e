-- uses: clean_profiles
-- Two names are linked if they fit one pattern, in which a character is replaced or inserted.
WITH RECURSIVE names AS (
    SELECT institution, count(*) AS profiles
    FROM clean_profiles WHERE institution <> '' GROUP BY ALL
),
patterns AS (
    SELECT institution, institution[:cut] AS head,
           unnest([institution[cut + 1:], institution[cut + 2:]]) AS tail
    FROM (SELECT institution, unnest(generate_series(0, length(institution))) AS cut FROM names)
    WHERE length(institution) >= 10
),
links AS (
    SELECT DISTINCT a.institution AS member, b.institution AS linked
    FROM patterns AS a JOIN patterns AS b USING (head, tail)
),
reach (institution, profiles, member) AS (
    SELECT institution, profiles, institution FROM names
    UNION
    SELECT institution, profiles, linked FROM reach JOIN links USING (member)
)
SELECT
    reach.institution,
    reach.profiles,
    first(member ORDER BY names.profiles DESC, member) AS canonical_name,
    count(*) AS cluster_names,
    sum(names.profiles)::BIGINT AS cluster_profiles
FROM reach
JOIN names ON names.institution = member
GROUP BY reach.institution, reach.profiles
