"""Library tests, run on small synthetic tables and the sample datasets in ``TEST_DATA_DIR``."""
