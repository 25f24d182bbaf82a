SELECT label, ord, printf('%.2f', mean) AS mean, printf('%.2f', median) AS median, printf('%.2f', q1) AS q1,
       printf('%.2f', q3) AS q3, printf('%.2f', iqr) AS iqr, printf('%.2f', min) AS min, printf('%.2f', max) AS max,
       printf('%.2f', std) AS std
FROM case_distribution
