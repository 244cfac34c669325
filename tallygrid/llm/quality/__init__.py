"""Quality filtering by weak supervision: a label model weights rule votes by estimated accuracy."""
