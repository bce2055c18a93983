-- user_majority_source
SELECT user_id, n_focal, n_other, inferred_source FROM majority
