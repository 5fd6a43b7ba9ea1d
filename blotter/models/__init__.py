"""Classifiers for arrest and offense type: features, repeatable split, naive Bayes, forests, metrics."""
