"""Data-preparation and modelling operators over DataFrames."""
