"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

from jobsieve.queries import all_queries, statement, statements
from tests.support import assert_same_rows, parametrize_queries, run_in_duckdb


@parametrize_queries(*sorted(all_queries().keys() & statements().keys()))
def test_query_matches_reference_sql(result, data_dir, name):
    columns, expected = run_in_duckdb(data_dir, statement(name))
    assert set(result.columns) - set(columns) <= {"position_id", "sendout_id"}
    assert [column for column in result.columns if column in columns] == columns
    assert_same_rows(
        [{column: row[column] for column in columns} for row in result.rows], expected
    )


@parametrize_queries("active_applications")
def test_active_applications_match_reference_order(result, data_dir):
    _, expected = run_in_duckdb(data_dir, statement("active_applications"))
    assert [row.asDict() for row in result.rows] == expected


@parametrize_queries("stream_offers_upsert", "stream_rejections")
def test_streams_assign_unique_non_null_ids(result):
    assert len({row[0] for row in result.rows} - {None}) == len(result.rows)


@parametrize_queries("stream_new_posting_alerts")
def test_alerts_contain_one_qualifying_offer_per_url(result, data_dir):
    _, qualifying = run_in_duckdb(data_dir, statement("alert_worthy_offers"))
    alerts = [row.asDict() for row in result.rows]
    assert sorted(alert["url"] for alert in alerts) == sorted(
        {row["url"] for row in qualifying}
    )
    assert all(alert in qualifying for alert in alerts)
