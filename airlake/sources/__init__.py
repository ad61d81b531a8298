"""Readers and writers of the lake's zones, catalog, landing area and relational store."""
