"""Models trained on sales data. No model is trained on sales after its cut-off date."""
