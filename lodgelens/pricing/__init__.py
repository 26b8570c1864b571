"""Price model training, validation and price recommendations."""
