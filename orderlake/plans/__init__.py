"""Table transforms, loaders, reports and the runnable jobs built from them."""
