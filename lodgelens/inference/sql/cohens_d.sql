SELECT mean_entire - mean_private AS mean_difference, cohens_d FROM welch_t_test
