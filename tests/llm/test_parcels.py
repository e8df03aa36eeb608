import numpy as np
import pytest

from tallyhouse.llm.parcels import PARCEL_SCHEMA, ShuffleRoute, Runs, pack, unpack
from tests.support import create_df


def test_pack_unpack_round_trip_preserves_values_and_dtypes():
    columns = [
        np.array([0, 2**64 - 1], np.uint64),
        np.array([-1.5, np.inf]),
        np.empty(0, np.int32),
        np.arange(9)[::2],
    ]
    for column, unpacked in zip(columns, unpack(pack(*columns)), strict=True):
        np.testing.assert_array_equal(unpacked, column, strict=True)


@pytest.mark.parametrize("fan_out", [3, 64])
def test_shuffle_routes_complete_runs_to_targets_with_bounded_fan_out(spark, fan_out):
    route = ShuffleRoute(20, fan_out)
    targets = np.arange(20)
    input_rows = []
    for source in (7, -4, 2):
        shuffle_blocks = route.parcels(
            Runs(
                np.full(20, source),
                targets,
                np.full(20, 2),
                [100 * source + np.arange(40)],
            )
        )
        assert len(shuffle_blocks["address"]) <= fan_out
        input_rows += zip(shuffle_blocks["address"].tolist(), shuffle_blocks["entries"])

    shuffled_rows = route.deliver(
        create_df(spark, PARCEL_SCHEMA, *input_rows)
    ).collect()
    for target in targets:
        (values,) = Runs.of(
            [row.entries for row in shuffled_rows if row.address == target]
        ).columns
        assert values.tolist() == [
            100 * source + 2 * target + offset
            for source in (-4, 2, 7)
            for offset in (0, 1)
        ]
