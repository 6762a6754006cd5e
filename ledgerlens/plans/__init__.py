"""Reports, KPIs and dashboard datasets over enriched invoices."""
