"""CSV write/read round trip on random text."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyrank.sources.csv import read_csv, write_csv
from tests.helpers import rows

# Made-up cell text: any characters except the NUL character (the reader's null marker)
# and lone surrogates, with quotes, commas, backslashes and line breaks made likely.
cell = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30),
    st.sampled_from(['"', '""', ",", "\\", '\\"', " lead", "trail ", "a\nb", "x\r\ny", "ünï", ""]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cell, cell), min_size=1, max_size=20))
def test_csv_round_trip(spark, data):
    df = spark.createDataFrame(data, "a string, b string")
    out = tempfile.mkdtemp(prefix="csv-prop-") + "/t"
    write_csv(df, out)
    assert rows(read_csv(spark, out, multiline=True).collect()) == rows(data)
