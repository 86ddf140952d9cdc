"""Operators that prepare text for training language models.

All operators handle edge cases consistently. Null text is treated as an empty string, and an empty input
produces an empty result. Extra columns are ignored, or passed through by operators that return documents;
in that case, output columns overwrite input columns of the same name. Each operator's docstring describes
how it handles ties and rows with null or duplicate ids.
"""
