import pytest
from pitlake.operators.edits import Update
from pitlake.operators.schema import SchemaMismatchError
from tests.support import at, create_df

PEOPLE_SCHEMA = "id int, name string"
CHANGES = [
    (1, "Ann", "insert", 0),
    (2, "Bo", "insert", 0),
    (1, "Ann", "update_preimage", 1),
    (1, None, "update_postimage", 1),
    (2, "Bo", "delete", 1),
    (1, None, "delete", 3),
    (1, "Ann", "insert", 3),
]


@pytest.fixture
def feed(spark):
    schema = f"{PEOPLE_SCHEMA}, change_type string, commit_version bigint, committed_at timestamp"
    return create_df(spark, [(*change, at(change[-1])) for change in CHANGES], schema)


def test_update_rejects_unknown_column(spark):
    with pytest.raises(SchemaMismatchError, match="nickname"):
        Update("true", {"nickname": "name"}).apply(create_df(spark, [], PEOPLE_SCHEMA))
