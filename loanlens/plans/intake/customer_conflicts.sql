-- Customers whose rows disagree about their details.
SELECT customer_id,
    count(*) AS row_count,
    count(DISTINCT customer_name) AS name_versions,
    count(DISTINCT age) AS age_versions,
    count(DISTINCT gender) AS gender_versions,
    count(DISTINCT city) AS city_versions,
    greatest(age_versions, count(DISTINCT lower(trim(customer_name, ' '))), count(DISTINCT lower(trim(gender, ' '))),
        count(DISTINCT lower(trim(city, ' ')))) <= 1 AS cosmetic_only
FROM loan_staging
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING greatest(name_versions, age_versions, gender_versions, city_versions) > 1
