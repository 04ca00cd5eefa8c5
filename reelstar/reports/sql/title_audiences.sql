SELECT tconst, primary_title, title_type, if(is_adult = 1, 'adult', 'non_adult') AS audience
FROM gold_dim_title
