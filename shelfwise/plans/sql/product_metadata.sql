-- needs: catalog
SELECT asin, title, imgUrl FROM metadata
