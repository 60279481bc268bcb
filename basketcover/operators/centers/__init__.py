"""Center selection and evaluation for point sets."""
