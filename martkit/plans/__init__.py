"""Jobs built from the operators: warehouse layers, analytics, dashboards, documents, reports."""
