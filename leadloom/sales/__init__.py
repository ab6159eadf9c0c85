"""Sales CRM analytics: deals, sales teams, accounts and management KPIs."""
