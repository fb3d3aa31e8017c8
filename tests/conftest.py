from tests.support.fixtures import data_dir, plain, run_sql, settings, spark

__all__ = ["data_dir", "plain", "run_sql", "settings", "spark"]
