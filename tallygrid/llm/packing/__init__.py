"""Pack documents into as few training sequences as possible without unnecessary splitting."""
