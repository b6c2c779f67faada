"""Sample shop extracts, small enough to compute expected results by hand.

All data is synthetic, and some rows are deliberately malformed. Product A2 has a duplicate key,
products A8 and A9 and warehouse W9 are orphan references, and cleaning drops warehouse W3.
"""

SHOP_EXTRACTS = {
    "produit": """\
id_produit,nom_produit,categorie,prix_unitaire,disponible,created_date
A1,"Thé vert, 100 g",Épicerie,4.50,true,2022-05-02
A1,"Thé vert, 100 g",Épicerie,4.5,TRUE,2022-05-02
A2,Bol,Maison,10,false,2022-06-01
A2,Bol bleu,Maison,10,false,2022-06-01
A3,Tasse,Maison,"6,20",true,2022-06-01
""",
    "entrepots": """\
id_entrepot,nom_entrepot,ville,pays,capacite_max,date_ouverture
W1,Quai haut,Orvel,Valdorie,900,2015-04-01
W2,Quai bas,Sarne,Valdorie,100,2018-09-12
W3,Annexe,Sarne,NA,50,2020-02-29
""",
    "commandes": """\
id_commande,id_produit,id_entrepot,quantite,prix_total,date_commande
O1,A1,W1,2,9.00,2023-12-31
O1,A1,W1,002,9,2023-12-31
O2,A1,W9,3,13.50,2024-02-29
O3,A2,W2,4,40.00,2024-08-15
O4,A8,W1,5,1.25,2024-08-16
O5,A9,W3,-1,-2.00,2024-08-17
O6,A1,W1,3 pcs,13.50,2024-08-18
O7,A1,W1,,13.50,2024-08-19
""",
    "livrasion": """\
id_commande;id_client;id_produit;date_commande;date_expedition;date_livraison;quantite;\
statut_livraison;entrepot_source
1;K1;A1;03/02/2024;04/02/2024;06/02/2024;2;livré;W1
2;K2;A2;27/02/2024;28/02/2024;05/03/2024;4;en retard;W2
3;K1;A8;10/04/2024;11/04/2024;08/04/2024;-1;en transit;W1
4;K3;A1;01/05/2024;01/05/2024;01/05/2024;7;annulé;W9
5;K3;A1;31/04/2024;01/05/2024;02/05/2024;1;livré;W1
""",
    "mouvements": """\
id_produit;id_entrepot;type_mouvement;quantite;date_mouvement
A1;W1;réception;30;02/01/2024
A1;W1;stockage;30;03/01/2024
A1;W2;expédition;45;13/01/2024
A2;W2;réception;8;14/01/2024
A8;W1;stockage;5;15/01/2024
""",
}
