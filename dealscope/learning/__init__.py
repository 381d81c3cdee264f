"""The win classifier: feature profiling, training, evaluation, explanation and scoring."""
