from starling.sources.jdbc import connection_from_env


def test_pg_variables_win_over_postgres_ones():
    # Made-up connection settings for this test.
    url, props = connection_from_env({
        "PGHOST": "db-a", "POSTGRES_HOST": "db-b", "POSTGRES_PORT": "6543",
        "POSTGRES_DB": "churn", "POSTGRES_USER": "etl", "POSTGRES_PASSWORD": "not-a-real-secret"})
    assert url == "jdbc:postgresql://db-a:6543/churn"
    assert props["user"] == "etl" and props["password"] == "not-a-real-secret"


def test_no_default_password():
    url, props = connection_from_env({})
    assert url == "jdbc:postgresql://localhost:5432/postgres"
    assert "password" not in props and "user" not in props
