"""Readers of the sample, patch, tile and log tables, and result writers."""

from ashgrid.sources.tables import read_table, covariate_columns, shared_covariates

__all__ = ["read_table", "covariate_columns", "shared_covariates"]
