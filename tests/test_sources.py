"""Workbook reading, committed multi-table writes and relational DDL.
Names and values below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from matchframe.sources.relational import create_table_statements


def test_relational_ddl_declares_keys_parents_first():
    statements = create_table_statements()
    assert statements[0].startswith("CREATE TABLE city (id BIGINT, name VARCHAR(255)")
    application = next(s for s in statements if s.startswith("CREATE TABLE volunteer_application"))
    assert "volunteer_id VARCHAR(15)" in application
    assert "FOREIGN KEY (request_id) REFERENCES request(id)" in application
    assert "PRIMARY KEY (id)" in application
