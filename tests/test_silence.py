"""Silent stretches of devices, on rows made up for the test."""

from pulsegrid.plans.ingest import device_silence_gaps
from tables import at, ms, readings


def test_only_stretches_longer_than_the_gap_are_listed(spark, tmp_path):
    before_1970 = at(1, 0).replace(year=1969)
    events = [
        ("a", at(1, 0), 1), ("a", at(1, 11), 1), ("a", at(1, 5), 1), ("a", at(1, 5), 1),  # 5, then 6 minutes
        ("b", at(1, 9), 1), ("b", at(1, 3), float("nan")),  # silent for 2 minutes; the other is invalid
        ("c", before_1970, 1), ("c", at(1, 4, 30), 1),
    ]
    got = {tuple(r) for r in device_silence_gaps(spark, readings(spark, str(tmp_path), events)).collect()}
    decades = (ms(at(1, 4, 30)) - ms(before_1970)) / 60_000
    assert got == {
        ("a", ms(at(1, 5)), ms(at(1, 11)), 6.0),
        ("c", ms(before_1970), ms(at(1, 4, 30)), decades),
        ("c", ms(at(1, 4, 30)), None, 6.5),
    }


def test_no_readings_give_no_stretches(spark, tmp_path):
    assert device_silence_gaps(spark, readings(spark, str(tmp_path), [])).count() == 0
