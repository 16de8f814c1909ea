SELECT *, count(*) AS copies FROM subaward_current GROUP BY ALL HAVING count(*) > 1
