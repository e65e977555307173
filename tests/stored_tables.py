"""Where the tests find the stored tables."""

import os


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
