"""Model training and evaluation on per-period features."""

PREDICTION = "predicted_value"
RESIDUAL = "residual"
