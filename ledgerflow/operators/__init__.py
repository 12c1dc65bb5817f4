"""DataFrame operators of the load: typing, de-duplication, matching, ids and audit."""
