"""Jobs with parameters, against DuckDB statements given the same parameters."""

from oracle import assert_same, duck
from tierline.plans.history import commits_between
from tierline.plans.monitoring import service_outages


def _silver_chain(folder):
    con = duck(folder)
    return [
        r[0]
        for r in con.sql(
            """
            WITH RECURSIVE cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor AND table_name = 'silver.giao_dich'),
            chain AS (SELECT snapshot_id, 1 AS pos FROM cur WHERE parent_id IS NULL
                      UNION ALL SELECT c.snapshot_id, chain.pos + 1 FROM cur c JOIN chain ON c.parent_id = chain.snapshot_id)
            SELECT snapshot_id FROM chain ORDER BY pos
            """
        ).fetchall()
    ]


def test_commits_between_chosen_snapshots(spark, odd):
    chain = _silver_chain(odd)
    after, through = chain[1], chain[-2]
    sql = f"""
    WITH RECURSIVE cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor AND table_name = 'silver.giao_dich'),
    chain AS (
      SELECT snapshot_id, made_current_at, 0::BIGINT AS steps FROM cur WHERE snapshot_id = {after}
      UNION ALL
      SELECT c.snapshot_id, c.made_current_at, chain.steps + 1 FROM cur c JOIN chain ON c.parent_id = chain.snapshot_id
      WHERE chain.snapshot_id <> {through}
    )
    SELECT * FROM chain WHERE steps > 0
    """
    df = commits_between(spark, odd, "silver.giao_dich", after, through)
    assert_same(df, odd, sql)
    # a through snapshot that does not descend from after gives nothing
    assert commits_between(spark, odd, "silver.giao_dich", chain[-2], chain[1]).count() == 0


def test_outages_with_other_threshold(spark, odd):
    sql = """
    WITH checks AS (
      SELECT DISTINCT ON (probe_id) probe_id, lower(trim(service)) AS service, started_at, COALESCE(http_code = 200, false) AS ok
      FROM health_probes
    ),
    runs AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY service ORDER BY started_at, probe_id) AS grp FROM checks)
    SELECT service, min(started_at) AS outage_start, max(started_at) AS outage_end, count(*)::BIGINT AS failed_checks
    FROM runs WHERE NOT ok GROUP BY service, grp HAVING count(*) >= 2
    """
    assert_same(service_outages(spark, odd, min_checks=2), odd, sql)
