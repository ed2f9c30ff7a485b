"""Machine learning models trained on the change data.

Each model is persisted as small tables in a directory and applied with column expressions and
joins, so later runs can score without training and retraining replaces the model in one step.
"""
