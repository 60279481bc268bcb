"""Tests that check the library against SQL, brute-force references and handwritten test data."""
