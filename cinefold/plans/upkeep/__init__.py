"""Bulk catalog maintenance: form imports, edit logs, cascading deletes and history."""
