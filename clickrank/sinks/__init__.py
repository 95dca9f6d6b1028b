"""Writers: catalog tables, the mart, serving views and the count topic."""
