"""Reports and jobs built from the operators: web shop, customers, flights."""
