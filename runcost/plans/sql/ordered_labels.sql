SELECT label, ord FROM case_distribution
