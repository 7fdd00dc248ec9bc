"""Models trained on the catalogue: ellipticity imputation, star/galaxy classification and colour clustering."""
