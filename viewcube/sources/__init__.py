"""Readers and writers: tables, parameter documents, API payloads, pages, workbooks."""
