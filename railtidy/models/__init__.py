"""Route arrival delay models that use only features available before the predicted month."""
