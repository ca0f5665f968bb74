SELECT *, model_rank = 1 AS promoted FROM $ranking
