import pytest


@pytest.fixture(scope="session")
def corpus(sample) -> str:
    """Return the directory containing the sample documents, labels, benchmark and pages."""
    return str(sample)
