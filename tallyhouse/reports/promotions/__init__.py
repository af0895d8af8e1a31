"""Reports on campaigns, discounts and cashback."""
