"""The jobs and reports, one module per business area."""
