import os
import sys

import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the landed tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from barsmith.session import local_session

    return local_session(8, shuffle_partitions=8, app="barsmith-tests")


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(base, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set beside the scale folders")
    return odd


def read_pd(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))
