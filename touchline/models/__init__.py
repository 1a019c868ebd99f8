"""Draw prediction: the modelling table, class balancing, classifiers and their evaluation."""
