SELECT
    currency, salary_frequency, count(*) AS customers, count(*) - count(amount) AS without_amount,
    min(salary) AS min_salary, median(salary) AS median_salary, avg(salary) AS mean_salary,
    max(salary) AS max_salary
FROM (SELECT *, if(amount IS NULL, NULL, salary_calculated) AS salary FROM parse_salaries)
GROUP BY ALL
