"""Random forest training, persistence, inference and inspection."""
