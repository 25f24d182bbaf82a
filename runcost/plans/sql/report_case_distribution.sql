SELECT label, ord, mean, median, q1, q3, iqr, min, max, std FROM case_distribution
