"""Prediction and clustering models trained on the CLEAN sessions in the silver layer."""
