"""The wide export holds the same values as the long cube."""

from viewcube.plans import cube


def test_wide_cells_equal_the_long_cube(spark, small):
    cells = ["views_q1_2025_us", "views_h2_2024_gb", "views_q2_2025_us_netflix", "views_q3_2025_row_netflix"]
    wide = cube.views_wide_export(spark, small, cells)
    assert wide.columns == ["title_uid", *cells]
    got = {r["title_uid"]: tuple(r)[1:] for r in wide.collect()}

    country, platform = cube.country_views(spark, small), cube.platform_views(spark, small)
    wanted = [
        country.where("period = 'q1' and year = 2025 and country = 'US'"),
        country.where("period = 'h2' and year = 2024 and country = 'GB'"),
        platform.where("period = 'q2' and year = 2025 and country = 'US' and platform = 'netflix'"),
        platform.where("period = 'q3' and year = 2025 and country = 'ROW' and platform = 'netflix'"),
    ]
    for i, rows in enumerate(wanted):
        values = {r["title_uid"]: r["views"] for r in rows.collect()}
        assert any(values.values())
        assert {uid: row[i] for uid, row in got.items()} == {uid: values.get(uid) for uid in got}
    assert set(got) == {r["title_uid"] for r in country.select("title_uid").distinct().collect()}
    alone = cube.views_wide_export(spark, small, cells[2:3])
    assert {r[0]: r[1] for r in alone.collect()} == {uid: row[2] for uid, row in got.items()}
