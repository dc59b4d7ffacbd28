import json
from pathlib import Path

import pytest

from tests.building import at
from trailmill.jobs import geography
from trailmill.sources.tables import read_table


def test_density_grid_is_partitioned_by_zoom_level(spark, awkward_tables, output):
    geography.density_grid(spark, awkward_tables, output)
    partition_dirs = {
        path.name
        for path in Path(output, "density_grid.parquet").iterdir()
        if path.is_dir()
    }
    assert partition_dirs == {
        f"cells_per_degree={level}" for level in (1, 10, 100, 1000)
    }
