WITH items AS (
    SELECT DISTINCT vin, defect_id AS code FROM cleaned
    WHERE vin IS NOT NULL AND defect_id NOT IN ('NONE', 'UNKNOWN')
),
givens AS (
    SELECT *, count(*) OVER (PARTITION BY antecedent_1, antecedent_2) AS given_cars
    FROM (
        SELECT vin, code AS antecedent_1, NULL AS antecedent_2 FROM items
        UNION ALL
        SELECT a.vin, a.code, b.code FROM items a JOIN items b ON a.vin = b.vin AND a.code < b.code
    )
),
thens AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS then_cars, count(DISTINCT vin) OVER () AS baskets FROM items
)
SELECT antecedent_1, antecedent_2, code AS consequent, count(*) AS cars, count(*) / given_cars AS confidence,
       confidence / (then_cars / baskets) AS lift
FROM givens JOIN thens USING (vin)
WHERE code <> antecedent_1 AND code IS DISTINCT FROM antecedent_2
GROUP BY 1, 2, 3, given_cars, then_cars, baskets
HAVING count(*) >= 2 AND 1000 * count(*) >= baskets
