"""Library test suite. Set the TEST_DATA_DIR environment variable to the directory containing the sample tables."""
